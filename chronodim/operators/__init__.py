"""DataFrame-to-DataFrame operators; none of them collects table rows."""
