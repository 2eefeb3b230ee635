"""Operators over DataFrames: relational basics, mutations, upserts, versioned tables."""
