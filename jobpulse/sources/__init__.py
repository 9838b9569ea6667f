"""Readers for the event topic, the raw event table, tracker exports and the job dimension."""
