"""Validation of landed quote service responses and extraction of their bars."""
