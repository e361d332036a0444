"""Graph analytics on the airport network: centrality, connected components and shortest paths."""
