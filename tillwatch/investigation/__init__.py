"""Leads for investigators: risky merchants, unusual payments and linked accounts."""
