"""Structured Streaming jobs that consume the topic. Each resumes from its checkpoint after a restart."""
