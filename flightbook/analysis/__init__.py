"""Analyses of flights, delivery and revenue recognition rules."""
