"""Watchlist reports for subscribers and correlation analysis of watched symbols."""
