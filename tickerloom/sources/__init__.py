"""Readers for prices, news archives and configuration files."""
