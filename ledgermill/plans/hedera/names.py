"""Result codes and transaction type names, exactly as the network reports them."""

SUCCESS = "SUCCESS"
DUPLICATE_TRANSACTION = "DUPLICATE_TRANSACTION"

SUBMIT_MESSAGE = "CONSENSUSSUBMITMESSAGE"

CONTRACT_CREATE = "CONTRACTCREATEINSTANCE"
CONTRACT_UPDATE = "CONTRACTUPDATEINSTANCE"
CONTRACT_DELETE = "CONTRACTDELETEINSTANCE"
CONTRACT_CALL = "CONTRACTCALL"
ETHEREUM_CALL = "ETHEREUMTRANSACTION"

CONTRACT_LIFECYCLE = (CONTRACT_CREATE, CONTRACT_UPDATE, CONTRACT_DELETE)
CALLS = (CONTRACT_CALL, ETHEREUM_CALL)
EXECUTIONS = (CONTRACT_CREATE, *CALLS)

# Associate, freeze and KYC transactions are intentionally excluded: their entity is not a token.
TOKEN_CHANGES = (
    "TOKENBURN",
    "TOKENCREATION",
    "TOKENDELETION",
    "TOKENFEESCHEDULEUPDATE",
    "TOKENMINT",
    "TOKENPAUSE",
    "TOKENUNPAUSE",
    "TOKENUPDATE",
    "TOKENWIPE",
)
