"""wenfen: news text classification as Spark DataFrame jobs.

Ingest crawler deliveries, prepare unspaced Chinese text (tokenize, segment,
drop stop words), build vocabularies and word vectors, score and train
TextCNN and LSTM classifiers across partitions, evaluate scoring runs, and
run the same preparation over streams.
"""

__version__ = "0.1.0"
