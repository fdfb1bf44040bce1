"""Input readers and fault-tolerant table writers."""
