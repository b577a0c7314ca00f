"""DataFrame operators of the payment monitor."""
