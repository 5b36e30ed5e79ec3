"""DataFrame transformations.

Operators expect tables without duplicate rows and dimensions with one row per id, which is what
`procurelens.sources.star.read_star` provides. They never deduplicate on their own.
"""
