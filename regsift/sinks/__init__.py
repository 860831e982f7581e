"""Sinks for the register, quarantine folders, audit copies and reports."""
