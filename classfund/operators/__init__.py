"""DataFrame operators over the table bundle: each takes tables or frames and returns a lazy DataFrame."""
