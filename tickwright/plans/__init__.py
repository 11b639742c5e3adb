"""Jobs over a folder of landed tables: batch jobs and streams run to completion."""
