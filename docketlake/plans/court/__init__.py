"""Court records pipeline: transforms county CSV files into tables of civil cases and their parties."""
