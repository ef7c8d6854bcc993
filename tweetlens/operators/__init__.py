"""DataFrame-to-DataFrame operators; batch and stream share them."""
