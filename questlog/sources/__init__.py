"""Readers for the game's inputs: the request log, the event topic, the store export and landed files."""
