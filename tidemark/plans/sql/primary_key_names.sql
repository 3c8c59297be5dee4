SELECT seq, pk_names FROM feed
