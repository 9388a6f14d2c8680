"""Jobs that read and publish tables: the batch ETL run, table jobs and incremental feed loads."""
