"""Reading extracts, writing results and holding shared tables."""
