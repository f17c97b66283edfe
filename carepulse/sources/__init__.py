"""Reading tables, CSV ingestion, upload validation and the patient registry."""
