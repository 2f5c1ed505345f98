"""Summary tables for analysts: monthly trends, segments and one-pass estimates."""
