"""Calendar, account-history and merchant-history features, and the combined feature table."""
