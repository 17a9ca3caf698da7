"""Dashboard metrics, estimates and models over replicated sale lines."""
