"""DataFrame-to-DataFrame operators. Each takes and returns a DataFrame and chains with
``DataFrame.transform``; none collects data to the driver."""
