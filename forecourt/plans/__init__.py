"""Business rules expressed as DataFrame plans, and the read-only reports built from them."""
