"""Data quality reports on the input feeds and the records that jobs exclude."""
