"""Dashboard reports built on Silver that supplement the Gold summary."""
