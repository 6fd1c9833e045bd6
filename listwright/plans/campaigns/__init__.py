"""Campaign reporting: returns, compliance and list quality based on delivery results."""
