"""DataFrame-in, DataFrame-out operators over log lines, corpus lines and click pairs."""
