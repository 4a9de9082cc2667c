"""Small models, fitted on a bounded sample of labelled documents."""
