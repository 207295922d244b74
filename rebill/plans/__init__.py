"""End-to-end plans: validation runs and the jobs built on them."""
