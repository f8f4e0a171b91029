"""ETL from manually entered spreadsheet rows to the customer, catalog and booking tables."""
