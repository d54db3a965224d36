"""Log sources: the file manifest and its selection rules, and record framing."""
