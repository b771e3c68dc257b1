"""Readers for the input tables and the shared work folder of stateful jobs."""
