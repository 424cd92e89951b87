"""Collaborative filtering on the sparse user-movie matrix, to model interactions that additive effects miss."""
