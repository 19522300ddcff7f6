"""Employee data ingestion and export: CSV deliveries, validated loads, database tables and exports."""
