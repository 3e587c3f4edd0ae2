"""Jobs over the shop's tables: reading, running operators, writing results."""
