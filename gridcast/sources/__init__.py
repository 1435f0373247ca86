"""Reading and writing the job tables and raw input files."""
