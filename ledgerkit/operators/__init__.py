"""Relational building blocks: temporal joins, spines, rates and de-duplication."""
