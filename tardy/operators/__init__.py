"""DataFrame -> DataFrame operators over the staged feed data and the delay history."""
