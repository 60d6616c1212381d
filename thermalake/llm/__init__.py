"""Operations that turn raw documents into language-model training data.

Each module holds one operation on a DataFrame of documents (``doc_id``, ``text`` and more columns):

* ``mixing`` -- draw documents from sources to target weights, dealt over output shards
* ``token_counts`` -- tokens of every document without keeping ids
* ``sharding`` -- shards of near-equal size that keep equal texts together
* ``near_duplicates`` -- groups of documents with nearly the same word shingles
* ``toxicity`` -- a classifier chain trained on labelled documents
* ``decontamination`` -- benchmark passages inside documents
* ``secret_scan`` -- credentials in texts, with a ledger of what has been scanned
* ``personal_data`` -- e-mail addresses, phone and card numbers, IP addresses
* ``token_files`` -- token ids in compressed files with random access
* ``quality_rules`` -- rejection limits that adapt to each language and source

``jobs`` applies them to the tables of a folder. All of them read null texts as empty ones.
"""
