"""A Kneser-Ney n-gram language model, stored as Elias-Fano tries sharded across the cluster."""
