"""Explicit schemas for the raw inputs and the tables that the jobs write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``, all nullable."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(source: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([source[name] for name in names])


SEARCH_PAGES = schema(
    fetch_id=BIGINT,
    run_id=BIGINT,
    region=TEXT,
    page_no=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)
AD_PAGES = schema(
    fetch_id=BIGINT,
    id=BIGINT,
    url=TEXT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    failure=TEXT,
    html=TEXT,
)

LISTING = schema(
    id=BIGINT,
    titulo=TEXT,
    precio_clp=TEXT,
    anio=TEXT,
    combustible=TEXT,
    transmision=TEXT,
    kilometraje=TEXT,
    vendedor=TEXT,
    region=TEXT,
    destacado=BOOLEAN,
    url=TEXT,
    fecha_scraping=TEXT,
)
DETAIL_FIELDS = schema(
    fecha_publicacion=TEXT,
    comuna=TEXT,
    marca=TEXT,
    modelo=TEXT,
    empresa=TEXT,
    direccion=TEXT,
    tipo_vendedor=TEXT,
    descripcion=TEXT,
    error=TEXT,
)
DETAIL = schema(schema(id=BIGINT), DETAIL_FIELDS)

# line_no is unique within a history table and increases in arrival order.
LISTING_HISTORY = schema(schema(line_no=BIGINT), LISTING)
DETAIL_HISTORY = schema(schema(line_no=BIGINT), DETAIL)
SOURCE_LINES = schema(line_no=BIGINT, detail_line_no=BIGINT)
INTERIM = schema(SOURCE_LINES, LISTING, DETAIL_FIELDS)

# Refresh state: the search fetches already processed, and the ads discovered, numbered globally.
PROCESSED_FETCHES = select_fields(SEARCH_PAGES, "run_id", "fetch_id")
DISCOVERED_ADS = schema(schema(find_no=BIGINT, day_no=INT), LISTING)

AD = schema(
    id=BIGINT,
    titulo=TEXT,
    precio_clp=BIGINT,
    anio=BIGINT,
    combustible=TEXT,
    transmision=TEXT,
    kilometraje=BIGINT,
    vendedor=TEXT,
    region=TEXT,
    destacado=BOOLEAN,
    url=TEXT,
    fecha_scraping=DATE,
    fecha_publicacion=DATE,
    comuna=TEXT,
    marca=TEXT,
    modelo=TEXT,
    empresa=TEXT,
    direccion=TEXT,
    tipo_vendedor=TEXT,
    descripcion=TEXT,
    edad_auto=BIGINT,
)
CLEAN = schema(SOURCE_LINES, AD)
FLAGGED_AD = schema(AD, es_automotora=INT)

SPECIFICATIONS = schema(
    tipo_carroceria=TEXT,
    cilindrada_cc=DOUBLE,
    potencia_hp=DOUBLE,
    traccion=TEXT,
    puertas=DOUBLE,
)
MODEL_TABLE = schema(
    select_fields(AD, "id", "url", "fecha_scraping", "precio_clp"),
    schema(log_precio=DOUBLE, es_automotora=INT),
    select_fields(AD, "anio", "edad_auto", "kilometraje", "marca", "modelo"),
    select_fields(AD, "region", "comuna", "combustible", "transmision"),
    SPECIFICATIONS,
    tiene_garantia=INT,
    unico_dueno=INT,
    al_dia=INT,
    flag_impecable=INT,
    score_match=DOUBLE,
    match_confirmado=INT,
    n_versiones=BIGINT,
    llave_aviso=TEXT,
    llave_catalogo=TEXT,
)

SPEC_CATALOG = schema(
    codigo=TEXT,
    anio=INT,
    tipo=TEXT,
    marca=TEXT,
    modelo=TEXT,
    version_modelo=TEXT,
    puertas=DOUBLE,
    cilindrada_cc=DOUBLE,
    potencia_hp=DOUBLE,
    combustible=TEXT,
    transmision=TEXT,
    traccion=TEXT,
    tasacion=BIGINT,
    permiso=BIGINT,
)
MODEL_RULES = schema(
    rule_no=BIGINT, kind=TEXT, marca_norm=TEXT, patron=TEXT, destino=TEXT
)
CRAWL_REGIONS = schema(slug=TEXT, crawl_order=INT, nombre=TEXT)
STOP_WORDS = schema(word=TEXT, kind=TEXT)
CSV_FILES = schema(file_id=BIGINT, kind=TEXT, content=TEXT)

INPUT_SCHEMAS = {
    "search_pages": SEARCH_PAGES,
    "ad_pages": AD_PAGES,
    "listing_raw": LISTING_HISTORY,
    "detail_raw": DETAIL_HISTORY,
    "warehouse_ads": AD,
    "spec_catalog": SPEC_CATALOG,
    "model_rules": MODEL_RULES,
    "crawl_regions": CRAWL_REGIONS,
    "stop_words": STOP_WORDS,
    "search_pages_next": SEARCH_PAGES,
    "ad_pages_next": AD_PAGES,
    "csv_files": CSV_FILES,
}
