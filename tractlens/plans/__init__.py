"""Query plans: warehouse builds, marts, business questions, reports and statistics."""
