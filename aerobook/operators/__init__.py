"""DataFrame-to-DataFrame operators of the booking pipeline and its reports."""
