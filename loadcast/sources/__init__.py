"""Readers, resolvers and writers for the raw tables."""
