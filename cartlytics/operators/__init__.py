"""DataFrame-to-DataFrame operators for order analytics and demand planning."""
