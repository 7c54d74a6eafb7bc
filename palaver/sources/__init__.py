"""Reading, ingesting and conforming the chat tables."""
