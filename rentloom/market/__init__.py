"""Long-term rental market analysis: benchmarks, trends, supply and amenities."""
