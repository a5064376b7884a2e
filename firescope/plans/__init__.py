"""The jobs' logic as DataFrame -> DataFrame functions, and the full refresh."""
