"""Count reports over the raw export, and the jobs that write, merge and compare them."""
