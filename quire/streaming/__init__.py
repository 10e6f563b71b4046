"""The rental and ride jobs kept current from change streams (Structured Streaming)."""
