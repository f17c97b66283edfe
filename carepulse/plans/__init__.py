"""Reports, revenue panels, chart datasets, data quality, trends, export and refresh."""
