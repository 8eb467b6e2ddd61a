"""Quality filtering with interpretable rules learned from labelled documents."""
