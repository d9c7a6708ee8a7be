"""Usage analytics for mobile apps on PySpark: from collector log files to published reports."""
