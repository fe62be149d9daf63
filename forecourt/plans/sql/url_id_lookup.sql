SELECT url, url_tail,
    url_tail IN (SELECT id::VARCHAR FROM listing_raw) AS in_listing,
    url_tail IN (SELECT id::VARCHAR FROM detail_raw) AS in_detail
FROM (SELECT DISTINCT url, string_split(url, '/')[-1] AS url_tail FROM ad_pages)
