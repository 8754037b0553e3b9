"""``DataFrame -> DataFrame`` steps: cleaning, lookups, extraction, linking, geocoding, bedrooms."""
