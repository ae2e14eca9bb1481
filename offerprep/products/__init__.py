"""Jobs that match and group related barcodes, listings, descriptions and assortments."""
