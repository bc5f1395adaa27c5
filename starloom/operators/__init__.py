"""DataFrame operators: cleaning, splitting, similarity, factorisation, search and evaluation."""
