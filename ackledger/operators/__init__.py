"""DataFrame operators: reconciliation steps and the skew-resistant primitives they use."""
