"""Clean raw employee records and report on rejected ones."""
