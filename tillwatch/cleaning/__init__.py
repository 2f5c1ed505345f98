"""Clean, enrich and label raw payments, and audit rejected rows."""
