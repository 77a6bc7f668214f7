"""Readers and writers for tables, configuration files, downloads, list files and rulesets."""
