"""SentencePiece encoding (using streaming Viterbi search) and decoding."""
