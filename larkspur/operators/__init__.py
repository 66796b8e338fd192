"""Table operators: projections, fills, rankings, profiles and features."""
