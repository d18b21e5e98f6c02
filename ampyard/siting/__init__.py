"""Site selection analysis: station locations, underserved demand clusters, and significance tests."""
